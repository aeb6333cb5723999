-- The live mart ends up as the mart of the whole tables.
-- uses: agg_channel_performance
SELECT * FROM agg_channel_performance
