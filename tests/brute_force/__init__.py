"""Pure Python reference implementations of the plans, favoring simplicity over speed.

Each module mirrors one in ``streamtally.plans`` without using Spark. Each function takes the tables
as lists of rows and returns the expected rows for the plan of the same name.
"""
