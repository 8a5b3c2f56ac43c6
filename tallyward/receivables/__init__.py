"""Accounts receivable: outstanding balances, aging, collection times and allocation of unapplied cash."""
