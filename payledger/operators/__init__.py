"""DataFrame -> DataFrame operators of the payment ledger."""
