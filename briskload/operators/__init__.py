"""DataFrame-to-DataFrame operators of the load: select, clean, check, merge and report."""
