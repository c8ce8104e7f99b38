"""Query plans over the star tables: reports, hierarchy, wide table and audits."""
