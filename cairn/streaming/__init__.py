"""Jobs that follow the tracker feed as it arrives and keep their tables up to date."""
