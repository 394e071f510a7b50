"""DataFrame operators: stratification, account features, profiling and deliveries."""
