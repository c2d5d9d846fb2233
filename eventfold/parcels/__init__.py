"""Parcel tracking: state tables, histories and delivery metrics from nested status updates."""
