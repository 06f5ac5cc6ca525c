"""Refresh jobs that write the output tables."""
