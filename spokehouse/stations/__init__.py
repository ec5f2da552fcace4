"""Station identity models that extend the station dimension: aliases, snapshot crosswalks and history."""
