"""Business logic of the account service, applied in bulk to request and command logs."""
