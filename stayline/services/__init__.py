"""Service booking system: members book time slots with priced line items."""
