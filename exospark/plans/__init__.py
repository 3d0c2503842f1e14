"""Pipeline stages as restartable jobs that read input files and write to an output directory."""
