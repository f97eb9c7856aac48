"""DataFrame-to-DataFrame operators: joins, features, profiles, metrics, monitors."""
