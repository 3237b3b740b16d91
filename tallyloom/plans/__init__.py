"""Multi-job pipelines: the nightly run and catch-up of missed refreshes."""
