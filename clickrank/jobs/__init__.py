"""Batch jobs that read input paths and write to an output directory. Each is a subcommand of `python -m clickrank`."""
