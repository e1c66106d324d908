"""DataFrame operators: samples, scores, metrics, profiles, forests."""
