"""End-to-end pipelines that read an input directory, apply operators and write to an output directory."""
