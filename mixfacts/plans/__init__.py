"""Pipeline definitions for the data model, and the jobs that publish and update it."""
