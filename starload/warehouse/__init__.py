"""The star schema and its storage backends."""
