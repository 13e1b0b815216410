"""Marketing response models that consume the fact tables, and their inputs."""
