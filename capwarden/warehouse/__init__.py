"""Versioned storage, staging, publishing, the run log and the catalog of the warehouse."""
