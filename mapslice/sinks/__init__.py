"""Writers for GIS files, archives and CSV files. Files are encoded and written on executors."""
