"""What jobs need from the cluster: a session, files, scratch space and side-by-side runs."""
