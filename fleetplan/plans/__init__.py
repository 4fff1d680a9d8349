"""The reconcile, classify, report and audit jobs as DataFrame functions."""
