"""Ad hoc SQL, predefined lookups, summary statistics and sampling."""
