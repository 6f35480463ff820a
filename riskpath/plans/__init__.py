"""Jobs: each wires operators to the extracts of one input folder and takes (spark, tables_dir)."""
