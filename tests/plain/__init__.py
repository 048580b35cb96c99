"""Pure-Python reference implementations of queries. They loop over full tables and share no code with the library.

Each public function is named after a query, takes its input tables as lists of rows, and yields the result rows.
"""
