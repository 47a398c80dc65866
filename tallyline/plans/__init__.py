"""Business pipelines: each module holds DataFrame functions for one domain and
``run_*`` entry points that read the landed tables from a folder."""
