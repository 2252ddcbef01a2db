"""Lake monitoring and maintenance jobs: audit, run monitoring and erasure."""
