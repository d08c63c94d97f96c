"""Reports and checks over the shop's tables, as DataFrame-to-DataFrame functions."""
