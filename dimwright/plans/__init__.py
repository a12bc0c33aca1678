"""End-to-end load pipelines: extract, stage, merge, publish and log."""
