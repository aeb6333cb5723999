"""Source feed definitions and readers."""
