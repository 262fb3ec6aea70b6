"""DataFrame-to-DataFrame operators over hourly load series."""
