"""End-to-end plans: the event report, text renderings, maintained tables and the batch run."""
