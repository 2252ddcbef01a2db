"""Business reports over the Silver tables."""
