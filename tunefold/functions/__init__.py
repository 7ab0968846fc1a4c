"""Column expressions shared by the jobs: text cleaning, typed JSON access, exact rounding."""
