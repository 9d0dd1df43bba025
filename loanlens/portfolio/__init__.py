"""Loan portfolio analytics: balances, arrears, exposure and default rates."""
