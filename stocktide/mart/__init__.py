"""Result storage: stage outputs, CSV exports, the keyed data mart and its database replica."""
