"""Reports on customers' CRM accounts and on the contacts synced to them."""
