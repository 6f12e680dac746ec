"""Jobs that read the raw tables of a source folder and compose operators."""
