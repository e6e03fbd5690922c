"""DataFrame operators: dedupe, validity, audits, baselines, bookings, roster, warehouse."""
