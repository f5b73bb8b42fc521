"""DataFrame-to-DataFrame transformations.

``places``, ``survey``, ``time_rules``, ``weather``, ``recommend`` and ``serving`` contain the business logic.
The other modules provide skew-resistant operators that keep that logic, and the reports, parallel when a hot key
holds a large share of the rows.
"""
