"""DataFrame-to-DataFrame operators; they read no files and know no folders."""
