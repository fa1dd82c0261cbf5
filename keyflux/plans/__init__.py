"""Named jobs over a folder of event tables, and reference SQL stating what many of them return."""
