"""DataFrame-to-DataFrame operators over orders, messages and result files."""
