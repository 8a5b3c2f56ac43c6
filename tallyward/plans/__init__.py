"""Model orchestration: publishing views, running data tests, persisting tables and keeping them up to date."""
