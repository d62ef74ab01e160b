"""The film store's business rules and reports, implemented as DataFrame transformations."""
