"""Writers for CSV directories, plain files and staging tables."""
