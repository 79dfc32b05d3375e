"""User accounts: sign-ups, sign-ins, activity and exports."""
