from flowmart.cli import main

main()
