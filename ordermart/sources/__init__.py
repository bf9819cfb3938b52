"""Table schemas, raw readers, CSV in and out, warehouse loads and guarded outputs."""
