from billsentry.cli import main

main()
