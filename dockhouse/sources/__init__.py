"""Files in and out: stages, file formats, bulk loads, external tables and exports."""
