"""DataFrame operators: each takes cleaned sources or intermediate tables and returns a
lazy DataFrame. None of them triggers an action."""
