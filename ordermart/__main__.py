from ordermart.cli import main

main()
