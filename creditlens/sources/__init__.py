"""Reading, storing and parsing the raw inputs."""
