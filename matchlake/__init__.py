"""matchlake: a Spark warehouse for tournament match data.

Raw feeds (a flat match table, a collection of tournament documents, a population
CSV and a hand-kept team-code seed) are conformed through bronze, silver and gold
layers into a star schema, and the gold layer feeds KPIs, measures, report queries
and data-quality checks.  Every step is a DataFrame transformation that Catalyst
plans and Spark runs across the cluster.
"""
