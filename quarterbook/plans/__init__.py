"""End-to-end jobs that turn landed files into output tables, for one quarter or all quarters."""
