"""The rooms system: members book rooms and pay for their stays."""
