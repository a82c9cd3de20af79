"""cashcast: cash-liquidity analytics for a network of cash agents, on Spark.

The package turns raw wallet statements into daily feature tables, profiles
them, trains and evaluates next-day withdrawal and deposit forecasts, and turns
forecasts into a cash reserve, a float top-up and a risk band per agent.

Every operator takes and returns DataFrames; jobs in :mod:`cashcast.plans`
read the landed tables from a folder and compose the operators.
"""

__version__ = "0.1.0"
