"""DataFrame transformations that derive machine states, task attempts, load and preemption from the logs."""
