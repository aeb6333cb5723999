"""Reports on channels, campaigns and customers."""
