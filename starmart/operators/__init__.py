"""Source-agnostic DataFrame operators for loading a warehouse."""
