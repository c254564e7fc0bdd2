"""Models that use leading signals from one source to predict events in another."""
