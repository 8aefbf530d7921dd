"""matchform: match-outcome analytics on Spark DataFrames.

Ingests raw season files with drifting headers, builds each team's pre-match
form and rest without leaking results, selects fixtures, fits and applies
multinomial outcome models and evaluates forecasts with distributed metrics.
"""
