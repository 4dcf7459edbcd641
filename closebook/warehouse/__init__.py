"""Jobs that load the lake and keep the stored models up to date."""
