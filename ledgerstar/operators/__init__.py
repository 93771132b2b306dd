"""DataFrame-to-DataFrame operators of the warehouse loads and reports."""
