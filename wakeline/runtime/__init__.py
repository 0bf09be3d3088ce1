"""How the jobs use a cluster: the session, shared working space, files and concurrent actions."""
