"""Sequential reference implementations of jobs that cannot be expressed in SQL. They share no code with the library."""
